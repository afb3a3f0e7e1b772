"""Production settings shared by the queries and the corpus pipeline."""

#: Documents with a quality classifier score below this threshold are rejected.
GOOD_QUALITY_SCORE = 0.7

#: Vocabulary files in the ``TOKENIZER_DIR`` directory.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
