WITH counted AS (
    SELECT date_trunc('quarter', call_date)::DATE AS quarter_start, mercado,
           if(channel_type = 'CASES', cat_bot, ifnull(cat_pca, cat_bot)) AS reason, count(*) AS interactions
    FROM {interactions_v1} WHERE reason IS NOT NULL GROUP BY ALL)
SELECT quarter_start, mercado, row_number() OVER (market ORDER BY interactions DESC, reason)::INT AS reason_rank,
       reason, interactions, interactions / sum(interactions) OVER market AS share
FROM counted
WINDOW market AS (PARTITION BY quarter_start, mercado)
QUALIFY reason_rank <= 5
