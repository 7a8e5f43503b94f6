-- uses: parsed_numbers
-- Every number above zero, rounded half to even to whole ten-thousandths (ticks).
WITH scaled AS (SELECT text, (written::DECIMAL(38, 10) * 10000000000)::HUGEINT AS n FROM parsed_numbers WHERE value > 0)
SELECT text, (n // 1000000 + (n % 1000000 > 500000 OR n % 2000000 = 1500000)::INTEGER)::BIGINT AS ticks
FROM scaled
