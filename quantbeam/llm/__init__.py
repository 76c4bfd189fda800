"""Training-corpus operators: cleaning, deduplication, decontamination, scoring and mixing of documents."""
