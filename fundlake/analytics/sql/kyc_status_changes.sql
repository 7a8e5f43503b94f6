-- uses: loaded_transactions
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY investor_id ORDER BY transaction_date, transaction_key) AS place,
        row_number() OVER (PARTITION BY investor_id, kyc_status ORDER BY transaction_date, transaction_key) AS in_status
    FROM loaded_transactions
), runs AS (
    SELECT investor_id, kyc_status, min(place) AS opens_at, count(*) AS size, sum(rupees) AS traded,
        arg_min(transaction_id, place) AS transaction_id, min(transaction_date) AS since
    FROM numbered
    GROUP BY investor_id, kyc_status, place - in_status
)
SELECT this.transaction_id, this.investor_id, this.since AS changed_on, prior.kyc_status AS from_status,
    this.kyc_status AS to_status, prior.size AS prior_transactions, prior.traded::DOUBLE AS prior_amount,
    (this.since - prior.since)::INTEGER AS days_in_status
FROM runs this JOIN runs prior ON prior.investor_id = this.investor_id AND prior.opens_at + prior.size = this.opens_at
