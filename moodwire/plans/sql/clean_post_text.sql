SELECT post_id, cleaned AS live_text,
       text.regexp_replace('http[^\r\n]*?[^\s\x0B]+', '', 'g').replace('#', '')
           .regexp_replace('[\s\x0B]+', ' ', 'g').regexp_replace('[,"]', ' ', 'g') AS detail_text
FROM ${distinct_posts}
