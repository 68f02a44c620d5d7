SELECT * EXCLUDE (topic, sent_at) FROM {{decoded_messages}} WHERE topic = 'all_games'
