"""Readers of topic landings, broker topics and stored tables."""

from wardflow.sources.topics import (ARRIVAL_COLUMNS, LANDING_META, MESSAGE_KEY, RAW_TOPIC_SCHEMA,
                                     arrival_order, distinct_messages, insert_values, read_kafka,
                                     read_table, read_topic_stream, source_json_topic, table_path)

__all__ = ["ARRIVAL_COLUMNS", "LANDING_META", "MESSAGE_KEY", "RAW_TOPIC_SCHEMA", "arrival_order",
           "distinct_messages", "insert_values", "read_kafka", "read_table", "read_topic_stream",
           "source_json_topic", "table_path"]
