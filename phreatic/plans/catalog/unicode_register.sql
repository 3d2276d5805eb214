-- uses: register
SELECT cd_piezometro, id_piezometro, nm_piezometro, tp_piezometro, fg_situacao, cd_empresa FROM register
