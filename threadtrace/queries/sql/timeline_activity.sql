SELECT hour, message_count FROM ${stream_timeline_activity}
