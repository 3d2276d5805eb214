-- uses: linked
SELECT feed, envelope_seq, category, reading_pos, reading_id, reading_id || '.jpg' AS file_name, has_file FROM linked
