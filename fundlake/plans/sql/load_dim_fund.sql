-- uses: loaded_funds
SELECT * FROM loaded_funds
