-- Once it has caught up, the stream holds what the batch job returns.
${export_statements}
