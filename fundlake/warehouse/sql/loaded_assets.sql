-- uses: loaded_performance
SELECT row_number() OVER (ORDER BY feed_pos) AS aum_key, * FROM loaded_performance WHERE aum_cr > 0
