"""End-to-end jobs: hourly preparation and labelling, publication, corpora,
training and the reports built on the serving table."""
