WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS three
    FROM placed WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), stop_words AS (
    SELECT unnest([word, upper(word[1]) || word[2:], upper(word)]) AS word FROM unnest(regexp_extract_all(
        'the of and to a in is that for it as was with be by on not this are or from at have
        der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
        de la le et les des en un du une que est pour qui dans par sur au pas avec
        de la que el en y a los se del las un por con no una su para es al lo', '\S+')) AS listed(word)
), stops AS (
    SELECT doc_id, count(*) AS n_stop_words FROM placed SEMI JOIN stop_words USING (word) GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        greatest(n_words, 1) AS per_word, greatest(len(lines), 1) AS per_line,
        len(list_filter(lines, lambda line: regexp_matches(line, '^[\s\x0B]*[-*•‣◦][\s\x0B]'))) AS bullets,
        len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[\s\x0B]*$'))) AS ellipses,
        list_filter([
            CASE WHEN n_words < 50 THEN 'n_words' END,
            CASE WHEN n_repeat_words / per_word > 0.5 THEN 'repeat_word_ratio' END,
            CASE WHEN word_chars / per_word NOT BETWEEN 3 AND 12 THEN 'mean_word_length' END,
            CASE WHEN n_symbols / per_word > 0.1 THEN 'symbols_per_word' END,
            CASE WHEN coalesce(n_stop_words, 0) / per_word < 0.06 THEN 'stop_word_ratio' END,
            CASE WHEN n_dup_lines / per_line > 0.5 THEN 'duplicate_line_ratio' END,
            CASE WHEN bullets / per_line > 0.9 THEN 'bullet_line_ratio' END,
            CASE WHEN ellipses / per_line > 0.3 THEN 'ellipsis_line_ratio' END,
            CASE WHEN n_words / per_line < 3 THEN 'words_per_line' END
        ], lambda name: name IS NOT NULL) AS failed_rules
    FROM parts LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, len(failed_rules) = 0 AS kept,
    failed_rules
FROM counted
