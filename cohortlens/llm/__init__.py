"""Preparing text corpora for language-model training: quality filters, duplicate
removal, benchmark decontamination, packing and archives, as Spark jobs."""
