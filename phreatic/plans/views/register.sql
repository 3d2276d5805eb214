-- Every instrument once, with clean text.
-- uses: legacy_texts
SELECT i.cd_piezometro, t.id_piezometro, t.nm_piezometro, t.tp_piezometro, cd_empresa,
       regexp_replace(nullif(i.fg_situacao, ''), '^[\t-\r\p{Z}\x{FEFF}]+|[\t-\r\p{Z}\x{FEFF}]+$', '', 'g') AS fg_situacao,
       coalesce(nullif(t.tp_piezometro, ''), 'OUTROS') AS type_group,
       coalesce(rtrim(i.fg_situacao, ' ') = 'A', false) AS is_active,
       coalesce(rtrim(i.fg_situacao, ' ') = 'A' AND cd_empresa = 18, false) AS in_catalog
FROM (SELECT DISTINCT * FROM instruments) i
LEFT JOIN (
    SELECT cd_piezometro,
           max(cleaned) FILTER (column_name = 'id_piezometro') AS id_piezometro,
           max(cleaned) FILTER (column_name = 'nm_piezometro') AS nm_piezometro,
           max(cleaned) FILTER (column_name = 'tp_piezometro') AS tp_piezometro
    FROM (SELECT *, regexp_replace(decoded, blank_ends, '', 'g') AS cleaned FROM legacy_texts)
    GROUP BY ALL
) t USING (cd_piezometro)
