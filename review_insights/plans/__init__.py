"""End-to-end jobs that read a corpus folder and return or write results."""
