"""Operators that prepare text corpora for training language models.

An operator takes a DataFrame with a ``text`` column (``url`` and ``html`` for web pages) and returns it with
additional columns. Unless its docstring says otherwise:

* each input row produces one output row, even with duplicate rows or null ids, and empty input produces empty output;
* null text is treated as an empty string, and text is never truncated;
* other columns pass through unchanged, except that an output column overwrites an input column of the same name.

Spark handles partitioning, shuffles and joins. Within a task, the vectorized kernels in :mod:`shortlens.llm.kernels`
process texts in blocks of a few megabytes, so memory usage depends on the longest text rather than the corpus size.
"""
