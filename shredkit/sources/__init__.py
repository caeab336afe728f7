"""Readers: broker records (batch, file stream or Kafka), landing folders and the column catalog."""
