SELECT row_number() OVER (ORDER BY play_count, radio NULLS FIRST, title NULLS FIRST)
           AS list_position, *
FROM {{play_counts}}
WHERE artist = 'Quorvel Nimbrath'
