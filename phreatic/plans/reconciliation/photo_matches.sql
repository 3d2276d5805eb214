-- uses: reconciled
SELECT feed, envelope_seq, category, reading_pos, reading_id, flushed_at, photo_seq FROM reconciled
