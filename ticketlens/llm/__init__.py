"""Preparation of text corpora for language-model training.

One module per operator; ``corpus_pipeline.py`` at the repository top chains five of them.
Every operator takes DataFrames, works on whole texts and leaves its scratch tables in the
shared folder that ``spark.checkpoint.dir`` names. Nothing else in the library imports this
subpackage.
"""
