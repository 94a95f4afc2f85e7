-- The street, number and addition of an address whose first line has the given words.
CASE WHEN len($1) < 2 THEN [coalesce($1[1], ''), '', coalesce($2.address_2, '')]
     WHEN regexp_full_match(replace($1[-2], '-', ''), '\d+') AND NOT regexp_full_match(replace($1[-1], '-', ''), '\d+')
         THEN [coalesce(array_to_string($1[1:len($1) - 2], ' '), ''), $1[-2], $1[-1]]
     ELSE [array_to_string($1[1:len($1) - 1], ' '), $1[-1], coalesce($2.address_2, '')] END
