"""Readers, decoders and encoders for the stored logs and topic records."""
