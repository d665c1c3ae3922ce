SELECT * EXCLUDE (verdict, first_unreadable) FROM labelled WHERE verdict = 'rejected'
