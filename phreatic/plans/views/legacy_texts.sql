-- Every text of the register: its bytes, how they read as Windows-1252, and the pattern of its blank ends.
SELECT cd_piezometro, column_name, raw,
       coalesce(array_to_string([
           CASE WHEN byte BETWEEN 128 AND 159 THEN substr('€�‚ƒ„…†‡ˆ‰Š‹Œ�Ž��‘’“”•–—˜™š›œ�žŸ', byte - 127, 1)
                ELSE chr(byte) END
           FOR byte IN [('0x' || pair)::INTEGER FOR pair IN regexp_extract_all(hex(raw), '..')]], ''), '') AS decoded,
       '^[\t-\r\p{Z}\x{FEFF}]+|[\t-\r\p{Z}\x{FEFF}]+$' AS blank_ends
FROM (SELECT DISTINCT * FROM instruments)
UNPIVOT (raw FOR column_name IN (id_piezometro, nm_piezometro, tp_piezometro))
