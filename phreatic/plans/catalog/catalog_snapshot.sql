-- uses: records
SELECT topic, cd_piezometro, id_piezometro, nm_piezometro, tp_piezometro, cd_empresa, fg_situacao,
       dt_inspecao, qt_leitura
FROM records
WHERE in_catalog
