-- Each text cut at two hashed places between its units, and rearranged around three sentinels.
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS original, regexp_extract_all(original, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n, [('0x' || sha256('1:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT doc_id, original, n, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(units[1:low], ''), '') AS prefix,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:n], ''), '') AS suffix,
        CASE WHEN n = 0 OR regexp_matches(original, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle ELSE original END) AS output_sha256,
    sha256(original) AS restored_sha256
FROM cut
