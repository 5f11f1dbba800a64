SELECT * FROM {{filter_artist}}
