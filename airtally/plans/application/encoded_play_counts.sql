SELECT *, '{' || concat_ws(',', '"radio":' || to_json(radio), '"artist":' || to_json(artist),
                           '"title":' || to_json(title), '"count":' || play_count) || '}' AS payload
FROM {{play_counts}}
