-- uses: lexicon_verdicts
SELECT * EXCLUDE (written) FROM lexicon_verdicts
