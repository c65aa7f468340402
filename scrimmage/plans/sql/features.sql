-- uses: feature_versions
SELECT * EXCLUDE (corrected) FROM feature_versions WHERE NOT corrected
