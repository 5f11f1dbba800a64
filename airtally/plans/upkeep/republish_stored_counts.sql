SELECT row_number() OVER (ORDER BY radio, title, artist) - 1 AS msg_offset,
       '{' || concat_ws(',', '"radio":' || to_json(radio), '"artist":' || to_json(artist),
                        '"title":' || to_json(title), '"count":' || play_count) || '}' AS payload
FROM stored_counts
