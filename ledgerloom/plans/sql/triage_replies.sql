SELECT stage, reply_id, status, length(text)::INT AS cleaned_length, len(items)::INT AS elements,
       objects::INT AS objects
FROM (${_replies})
