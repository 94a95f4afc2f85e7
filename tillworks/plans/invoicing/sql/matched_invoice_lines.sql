-- The invoice lines of the orders that meet a condition, with their batches.
WITH lines AS (
    SELECT id AS order_id, line_no, line FROM {{lines {{current order_docs}}; line_items}} WHERE $1
), texts AS (
    SELECT answer ->> 'Sku' AS sku, answer ->> 'Description' AS product_text FROM {{responses product_stock}}
    WHERE sku <> '' AND product_text <> ''
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY fetched_at DESC, response_id DESC) = 1
), answers AS (
    SELECT order_id, json_extract(answer, '$.BatchLines[*]') AS listed FROM {{responses order_batches}}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, response_id DESC) = 1
), batches AS (
    SELECT order_id, product_text, arg_max(line ->> '$.BatchContent.Title', line_no) AS batch, min(line_no) AS place
    FROM {{lines answers; listed}} JOIN texts ON sku = (line ->> 'Sku')
    WHERE (line ->> '$.BatchContent.Title') <> ''
    GROUP BY ALL
), pairs AS (
    -- DuckDB measures distance in bytes, so each character beyond ASCII is swapped for a control character.
    SELECT order_id, line_no, batch, place,
        array_to_string(list_sort(list_distinct(regexp_extract_all(lower('é' || line.name || product_text), '[^ -~]'))), '')
            AS wide,
        list_transform([line.name, product_text], lambda text:
            translate(lower(text), wide, array_to_string(list_transform(range(1, 32), lambda code: chr(code::INT)), '')))
            AS sides,
        CASE WHEN length(sides[1]) <= length(sides[2]) THEN sides ELSE list_reverse(sides) END AS by_length
    FROM lines JOIN batches USING (order_id)
    WHERE line.name <> ''
), best AS (
    SELECT order_id, line_no, batch,
        100 * (1 - list_min(list_transform(range(1, length(by_length[2]) - length(by_length[1]) + 2), lambda start:
            levenshtein(by_length[1], substr(by_length[2], start, length(by_length[1]))))) / length(by_length[1])) AS score
    FROM pairs
    WHERE score > 0
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY score DESC, place) = 1
)
SELECT order_id, line_no, {{title_case line.name}} AS description, 'Bio' AS label, line.quantity AS quantity,
    {{unit_price line.price}} AS price, {{amount line.subtotal}} AS subtotal, batch, coalesce(score, 0) AS score
FROM lines LEFT JOIN best USING (order_id, line_no)
