"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer `doc_id` column and a `text` column. Unless documented otherwise:

- Null text is treated as empty, and long texts are never truncated.
- IDs may be null or duplicated. Each row is treated as a separate document.
- Empty input produces empty output.
- When an operator preserves the input columns, its output columns overwrite any with the same name. All other
  columns pass through unchanged, regardless of their names.

Nothing else in fundlake depends on this package.
"""

from fundlake.session import register_pickle_by_value

register_pickle_by_value(__name__)
