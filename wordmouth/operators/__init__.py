"""DataFrame operators: dedupe, sentiment, stems, phrases, vocabularies, topic models."""
