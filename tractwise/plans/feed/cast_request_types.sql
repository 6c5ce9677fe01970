SELECT * FROM typed_feed
