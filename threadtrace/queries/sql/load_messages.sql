SELECT * FROM ${reload_messages}
