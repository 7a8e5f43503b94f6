-- uses: traced_rows
SELECT feed, feed_pos, reason, CASE WHEN reason = 'duplicate' THEN first_pos END AS duplicate_of
FROM traced_rows
WHERE reason IS NOT NULL
