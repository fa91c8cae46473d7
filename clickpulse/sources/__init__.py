"""Inputs and outputs: the Kafka topic, the Parquet lake and the lookup lists."""
