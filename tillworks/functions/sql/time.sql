-- An ISO or month-first date with an optional time of day. A fraction and an offset are dropped.
CASE WHEN regexp_full_match({{trim $1}},
    '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([T ]\d\d:\d\d(:\d\d)?)?(\.\d+)?(Z|[+-]\d\d:\d\d)?')
THEN try_strptime(replace(regexp_replace({{trim $1}}, '(\.\d+)?(Z|[+-]\d\d:\d\d)?$', ''), 'T', ' '),
    ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']) END
