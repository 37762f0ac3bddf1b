concat('Цена ', CASE WHEN change_pct > 0 THEN 'выросла' ELSE 'упала' END, ' на ', round(abs(change_pct), 1), '%',
       chr(10), name, ' (', source, ')',
       chr(10), 'Было: ', price_prev, ' ₽ → Сейчас: ', price_latest, ' ₽')
