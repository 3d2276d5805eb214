-- The delivered readings with the origin of their image.
-- uses: linked, fates
SELECT linked.*, photo_seq,
       CASE WHEN photo_seq IS NOT NULL THEN 'fresh' WHEN has_file THEN 'stored'
            WHEN own_path IS NOT NULL THEN 'carried' ELSE 'none' END AS origin
FROM linked LEFT JOIN fates USING (envelope_seq, category, reading_pos)
