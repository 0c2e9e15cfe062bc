SELECT ord,
    regexp_matches(text, '{{word sales|cro|bdr|sdr}}|revenue|business development') AS is_sales,
    regexp_matches(text, '(^|{{non_word}})(([se]\.?)?v\.?p\.?|vice president)'
        || '[^\p{L}0-9_\n](.*[^\p{L}0-9_\n])?sales($|{{non_word}})') AS excluded_vp_sales,
    CASE WHEN excluded_vp_sales THEN false
        WHEN contains(text, 'founder') THEN true
        WHEN regexp_matches(text,
            'assistant|board member|board of advisor|product owner|{{word advisor|investor|coach}}')
            THEN false
        WHEN regexp_matches(text, 'chief executive|{{word ceo|owner}}') THEN true
        WHEN contains(text, 'president') AND NOT contains(text, 'vice president') THEN true
        ELSE is_sales END AS is_contact
FROM (SELECT ord, lower(coalesce(title, '')) AS text FROM contacts)
