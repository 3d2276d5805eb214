-- uses: records
SELECT topic, * EXCLUDE (topic, type_group, is_active, in_catalog) FROM records WHERE in_catalog
