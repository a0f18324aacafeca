"""Jobs that prepare text corpora for language-model training.

Each module holds one job over Spark DataFrames: repeated-text removal,
near-duplicate search for vectors, documents and lines, token files,
main-text extraction, quality scoring, benchmark decontamination, packing
and conversation building. ``queries`` applies them to a folder of tables.
"""
