-- The action log's records unchanged, copies included.
SELECT topic, "partition", "offset", "timestamp", key, value FROM producer_log WHERE topic = 'RandomProducerAction'
