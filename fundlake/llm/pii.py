"""Pseudonymize PII and credentials with surrogates that keep text natural and preserve referential integrity.

Each entity maps to one surrogate across the corpus. Surrogates are unique and never equal a real entity value. Only
documents that contain a mention are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    conv,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
)

from fundlake.llm.corpus import unique_column_name, text_or_empty
from fundlake.llm.entities import (
    interleave,
    mention_pattern,
    extract_name_words,
    parse_mentions,
    rewrite_mention,
)
from fundlake.llm.surrogates import ATTEMPTS_PER_LENGTH, generate_surrogate, hmac_sha256
from fundlake.operators.selection import union_all
from fundlake.scratch import scratch_table

# Variable-length formats never reach this limit. Fixed-length formats that do have run out of unused values.
MAX_ATTEMPTS = 200


def _derive_key(entities: DataFrame) -> bytes:
    """Derive a key that can only be reproduced by knowing every entity in the corpus."""
    digest = sha2("value", 256)
    parts = [
        bit_xor(conv(substring(digest, start, 15), 16, 10).cast("long"))
        for start in (1, 16, 31, 46)
    ]
    return repr(tuple(entities.agg(*parts).first())).encode()


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each entity (a distinct `value` and its `kind`) a unique `surrogate` that matches no real value.

    Collisions on an unused candidate are resolved by earliest attempt, then lowest value. The few entities left
    unassigned are retried with a batch of new candidates.
    """
    kind = col("kind")
    value = col("value")
    attempt = col("attempt")
    seed = hmac_sha256(key, concat_ws(":", attempt, value))
    candidate = generate_surrogate(kind, value, attempt, col("seed"), key).alias(
        "surrogate"
    )
    reserved = [entities.select(value.alias("surrogate"))]
    assigned = []
    pending = entities
    first_attempt = 0
    last_attempt = 0
    while first_attempt < MAX_ATTEMPTS:
        attempts = pending.withColumn(
            "attempt", explode(sequence(lit(first_attempt), lit(last_attempt)))
        ).withColumn("seed", seed)
        # Reserved values have a null attempt, which sorts first and so takes precedence over any new candidate.
        candidates = union_all(
            [attempts.select("value", "attempt", candidate), *reserved]
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(struct("attempt", "value")).alias("claim")
        )
        accepted = deduplicated.select("surrogate", "claim.*").filter(
            attempt.isNotNull()
        )
        aggregations = [
            F.max("kind").alias("kind"),
            min_by("surrogate", "attempt").alias("surrogate"),
        ]
        round_result = scratch_table(
            union_all([pending, accepted]).groupBy("value").agg(*aggregations),
            "surrogates",
        )
        assigned.append(round_result.dropna(subset="surrogate"))
        reserved.append(assigned[-1].select("surrogate"))
        pending = round_result.filter(col("surrogate").isNull()).drop("surrogate")
        if not pending.count():
            return union_all(assigned)
        first_attempt = last_attempt + 1
        last_attempt = last_attempt + 3 * ATTEMPTS_PER_LENGTH
    raise RuntimeError(
        f"Some entities have no free surrogate after {MAX_ATTEMPTS} attempts"
    )


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace the entities in `text` with surrogates, and add `n_replaced` (the mention count) and `pii_kinds`.

    Covers email, street, IP and MAC addresses; phone, card and account numbers; national ids; person names; and
    credentials, including private keys and passwords in URLs. Once a person name is detected in a text, every
    occurrence of each of its words in that text is replaced.

    The same `key` produces the same surrogates on every run, except where they collide with other entities. The key
    appears in query plans, so treat Spark event logs as equally sensitive. If omitted, it is derived from all
    entities combined, which is safe only if the corpus has too many entities to guess.

    Texts are scanned in full. Those without entities, including null and empty texts, are returned unchanged. All
    rows are kept, including duplicates. Existing `n_replaced` and `pii_kinds` columns are overwritten, other columns
    are preserved, and empty input returns no rows.
    """
    temp_cols = [
        unique_column_name(docs, base_name)
        for base_name in ("row", "names", "found", "affected", "filled")
    ]
    row_id_col, names_col, mentions_col, has_pii_col, replacements_col = temp_cols
    pattern = mention_pattern(col(names_col))
    annotated = (
        docs.withColumns(
            {
                row_id_col: monotonically_increasing_id(),
                names_col: extract_name_words(text_or_empty()),
            }
        )
        .withColumn(mentions_col, regexp_extract_all(text_or_empty(), pattern, 0))
        .withColumn(has_pii_col, size(mentions_col) > 0)
    )
    scanned = scratch_table(annotated, "scanned", has_pii_col)
    docs_with_pii = scanned.filter(col(has_pii_col))

    raw_mentions = docs_with_pii.select(
        col(row_id_col).alias("row"), posexplode(mentions_col).alias("place", "mention")
    )
    mentions = scratch_table(parse_mentions(raw_mentions), "mentions")
    raw_entities = union_all(
        [mentions.select("value", "kind"), docs_with_pii.select(inline(names_col))]
    )
    entities = scratch_table(
        raw_entities.groupBy("value").agg(F.min("kind").alias("kind")), "entities"
    )
    surrogates = assign_surrogates(
        entities, key or _derive_key(entities)
    ).withColumnRenamed("kind", "entity_kind")

    replacement = struct(
        "place", rewrite_mention(col("surrogate")).alias("text"), "entity_kind"
    )
    replacements = (
        mentions.join(surrogates, "value")
        .groupBy(col("row").alias(row_id_col))
        .agg(sort_array(collect_list(replacement)).alias(replacements_col))
    )
    changed = docs_with_pii.join(replacements, row_id_col).withColumns(
        {
            "text": interleave(
                split(text_or_empty(), pattern), col(replacements_col)["text"]
            ),
            "n_replaced": size(replacements_col).cast("long"),
            "pii_kinds": sort_array(
                array_distinct(col(replacements_col)["entity_kind"])
            ),
        }
    )
    defaults = {
        "n_replaced": lit(0).cast("long"),
        "pii_kinds": array().cast("array<string>"),
    }
    unchanged = scanned.filter(~col(has_pii_col)).withColumns(defaults)
    return unchanged.drop(*temp_cols).union(changed.drop(*temp_cols))
