SELECT * FROM {{artist_totals_additive}}
