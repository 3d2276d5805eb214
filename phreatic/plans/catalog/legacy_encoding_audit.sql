-- uses: legacy_texts
SELECT cd_piezometro, column_name, CASE WHEN is_utf8 THEN 'utf8' ELSE 'undefined_byte' END AS problem,
       regexp_replace(decoded, blank_ends, '', 'g') AS published_text,
       regexp_replace(CASE WHEN is_utf8 THEN as_utf8 ELSE replace(decoded, chr(65533), '') END, blank_ends, '', 'g') AS repaired_text
FROM (SELECT *, try(decode(raw)) AS as_utf8, length(as_utf8) < octet_length(raw) AS is_utf8 FROM legacy_texts)
WHERE is_utf8 OR contains(decoded, chr(65533))
