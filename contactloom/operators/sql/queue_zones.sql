SELECT *, if(idioma = 'PT', 'BR', 'SSC') AS zona FROM {classify_queues} WHERE n >= 100
