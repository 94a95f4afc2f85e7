-- The time that a form gives as a day and an optional clock.
CASE WHEN regexp_full_match($1 || ' ' || coalesce($2, ''), '\d{4}-\d\d-\d\d (\d\d:\d\d)?')
     THEN {{time $1 || ' ' || coalesce($2, '')}} END
