SELECT * EXCLUDE (verdict, first_unreadable) FROM labelled
