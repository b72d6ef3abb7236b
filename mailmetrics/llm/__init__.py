"""Training-data preparation: deduplication, decontamination, mixing, scoring, search and encoding of documents."""
