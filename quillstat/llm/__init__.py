"""Operations for preparing language-model training data.

Each module holds one operator with a general interface and the job that applies it
to a stored table: quality rules, near-duplicate joins, repeated-passage removal,
source mixing, subword encoding, token counts, toxicity, licence scans, main-text
extraction, nearest-neighbour search, filter audits, language identification and
importance resampling.
"""
