SELECT id, replace(replace(body, chr(10), ''), '&#x200B', '') AS clean FROM comment_feed
