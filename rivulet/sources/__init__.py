"""Sources: topic messages (Kafka or a table of Kafka-shaped rows), CSV folders,
storage listings and result-folder lines, as batch or streaming DataFrames."""
