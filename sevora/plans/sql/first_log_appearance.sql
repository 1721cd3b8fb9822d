SELECT id, first_seq, lines FROM first_app
