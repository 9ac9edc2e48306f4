SELECT * FROM ${merged_dimensions}
