WITH stored_messages AS ${transform_export}
SELECT * FROM ${reload_messages}
