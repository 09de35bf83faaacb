WITH calls AS (
    SELECT id, string_split(id, ',') AS pieces, item ->> 'marketKey' AS raw_key, item -> 'result' AS r
    FROM page_records WHERE entity = 'positionCalls'
)
SELECT id, integer_text(pieces[1]) AS block, pieces[2] AS account, pieces[3] AS market, hex_text(raw_key) AS market_key,
       CASE WHEN json_type(r, '$[0]') = 'ARRAY' THEN {
           'id': integer_text(r ->> '$[0][0]'), 'last_funding_index': integer_text(r ->> '$[0][1]'),
           'margin': amount(r ->> '$[0][2]'), 'last_price': amount(r ->> '$[0][3]'), 'size': amount(r ->> '$[0][4]')
       } END AS pos,
       amount(r ->> 1) AS notional_value, amount(r ->> 2) AS profit_loss, amount(r ->> 3) AS accrued_funding,
       amount(r ->> 4) AS remaining_margin, amount(r ->> 5) AS accessible_margin, amount(r ->> 6) AS liquidation_price,
       CASE WHEN json_type(r, '$[7]') = 'BOOLEAN' THEN (r ->> 7)::BOOLEAN END AS can_liquidate,
       CASE WHEN json_type(r, '$[8]') = 'ARRAY' THEN [amount(v) FOR v IN json_extract_string(r, '$[8][*]')] END
           AS field_8
FROM calls
