SELECT * EXCLUDE (linkedin_post_signal) FROM post_signal WHERE linkedin_post_signal
