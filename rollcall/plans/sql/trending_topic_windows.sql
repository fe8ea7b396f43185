-- Topic windows with more than five mentions.
SELECT topic_name, counter, date FROM ({topic_window_counts}) WHERE counter > 5
