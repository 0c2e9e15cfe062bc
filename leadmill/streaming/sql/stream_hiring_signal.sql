SELECT * EXCLUDE (hiring_signal) FROM hiring_feed_signal WHERE hiring_signal
