"""Corpus preparation for language-model training.

Quality scoring, near-duplicate search, benchmark decontamination, personal
data surrogates, sequence packing, token counts, text extraction, toxicity
scoring and shard placement.  Each operator takes DataFrames and returns one;
``gridflow.llm.jobs`` runs them over a folder of tables.
"""
