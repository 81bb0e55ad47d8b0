-- uses: lexicon_verdicts
SELECT * EXCLUDE (written) FROM (SELECT DISTINCT * FROM lexicon_verdicts)
