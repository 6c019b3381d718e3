"""Operators that prepare text for language-model training.

Each module holds one operator with its general interface and the job that
applies it to a stored table: main-text extraction from web pages, near-copy
groups, quality and toxicity models, benchmark decontamination, token counts,
sequence packing, quality rules, shard placement, chat formatting, an audit of
how filters interact, language identification and fill-in-the-middle texts.
They share the small helpers in ``textarrow`` and nothing else in the package
depends on them.
"""
