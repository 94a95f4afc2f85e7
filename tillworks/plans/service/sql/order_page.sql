SELECT * EXCLUDE (row_no) FROM {{labelled_orders}} WHERE row_no <= 20
